"""DataFrame-to-DataFrame operators.  None of them triggers a Spark action,
except where a docstring says it reads a small configuration table."""
