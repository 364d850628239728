"""Table operators and fitted models that work on any DataFrame."""
