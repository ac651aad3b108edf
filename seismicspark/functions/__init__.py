"""Reusable column expressions that centralize the domain rules. All of them run in the JVM."""
