"""Relational operators the jobs share: size-checked broadcasts, null-safe and null-aware
joins, top-k per group and repeated-row groups."""
