"""Run-keyed, idempotent writes and ordered text exports."""
