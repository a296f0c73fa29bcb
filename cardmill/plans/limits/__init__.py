"""Reports on credit limit history, utilisation and the effect of limit increases."""
