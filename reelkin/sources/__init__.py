"""Reading input tables and text files, and publishing results."""
