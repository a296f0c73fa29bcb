"""Score evaluation, campaign targeting and score table maintenance."""
