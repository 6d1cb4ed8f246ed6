"""Streaming jobs: land deliveries as they arrive and keep the cleaned facts,
the spend mart and the monthly leaders current with restart-safe upserts."""
