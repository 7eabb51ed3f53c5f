"""DataFrame transformations for trial participant data, from cleaning to model monitoring."""
