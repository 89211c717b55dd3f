"""Movie business logic expressed as logical plans, shared by the batch and streaming jobs."""
