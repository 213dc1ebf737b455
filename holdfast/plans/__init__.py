"""End-to-end jobs that chain operators, stages and models and write their results to an output directory."""
