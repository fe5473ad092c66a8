"""Structured Streaming jobs: serving metrics, upload scoring, training loss
curves and the image catalogue, each restartable from its checkpoint."""
