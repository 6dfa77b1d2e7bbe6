"""End-to-end batch jobs that compose operators and write results to an output directory."""
