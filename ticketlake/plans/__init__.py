"""End-to-end pipelines that chain several jobs. Scheduling is left to an external scheduler."""
