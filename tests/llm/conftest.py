"""The text operators' tests use the fixtures of the folder above."""
