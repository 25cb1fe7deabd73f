"""Jobs that chain the operators over a folder of raw tables."""
