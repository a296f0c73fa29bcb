"""Jobs that prepare and evaluate the model inputs."""
