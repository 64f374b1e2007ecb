"""Plain Python reference implementations using nested loops, ``re`` and ``difflib``, with no indexing or pruning."""
