"""Multi-step jobs: extraction, consolidation, publication and the full run."""
