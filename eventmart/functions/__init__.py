"""Column expressions for cleaning text, parsing CSV cells and handling timezone-naive timestamps."""
