"""Column expressions for lenient casts, dates, keys and measures. All use built-ins and never fail on dirty text."""
