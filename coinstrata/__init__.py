"""Bronze, silver and gold layers for digital-asset market data, with downstream analytics."""

__version__ = "0.1.0"
