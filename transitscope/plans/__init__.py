"""End-to-end plans: the staged pipeline with reusable, parameter-checked stage outputs."""
