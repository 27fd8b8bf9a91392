"""Jobs that read and write tables by path, composed from the operators."""
