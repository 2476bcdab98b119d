"""Column expressions that use only built-in functions and tolerate dirty data in ANSI mode."""
