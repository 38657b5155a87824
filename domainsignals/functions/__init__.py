"""Column-level building blocks: JSON bodies, text, HTML, addresses and maps.

Every function returns a Spark ``Column`` made of built-in expressions, so it runs
inside whole-stage code generation with no Python on the executors.
"""
