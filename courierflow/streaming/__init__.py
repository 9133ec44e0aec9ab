"""Structured Streaming jobs: order assembly from the status topic and its live rollup."""
