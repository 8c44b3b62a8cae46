"""Column expressions shared by the operators. All of them stay inside the JVM (no Python per row)
except the Unicode normalisation in ``text.nfkc_lower``."""
