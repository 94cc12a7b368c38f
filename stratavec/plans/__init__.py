"""End-to-end pipelines built from the operators: embed, resume, refresh and tune."""
