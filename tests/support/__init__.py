"""Test helpers: table builders, brute-force reference implementations and result comparisons."""
