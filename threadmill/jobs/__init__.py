"""End-to-end batch jobs that read inputs and write results, never overwriting earlier results."""
