"""End-to-end pipelines built from the operators to clean, publish and refresh a snapshot."""
