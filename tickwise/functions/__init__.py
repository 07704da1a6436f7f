"""Column expressions: JSON codecs, strict number and time parsing, labels."""
