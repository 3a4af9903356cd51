"""Table plans: cleaning pipelines, checks, reports and learned models."""
