"""Column-level building blocks: text folding, strict JSON access, dates, geometry."""
