"""Order analytics for an online marketplace, from raw exports to validated and published marts."""

__version__ = "0.1.0"
