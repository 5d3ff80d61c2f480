"""The landing zone: validating source files, staging them and merging their readings."""
