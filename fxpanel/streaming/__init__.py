"""The live feed as a Structured Streaming job."""
