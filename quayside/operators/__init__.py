"""Generic DataFrame operators used by the cleaning, audit and feature plans."""
