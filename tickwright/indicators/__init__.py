"""Time-series indicators: technical analysis, Hurst exponents and user-defined algorithms."""
