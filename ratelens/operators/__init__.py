"""Reusable DataFrame operators: latest row per key, aggregates, top-n, numbering, list splitting."""
