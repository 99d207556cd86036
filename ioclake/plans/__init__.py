"""End-to-end runs: batch, training, scoring and block-list updates."""
