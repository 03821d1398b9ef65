"""End-to-end batch jobs that read input paths, write outputs and log their results."""
