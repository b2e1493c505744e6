"""Business reports, each implemented as a function over a star schema.

Facts are pre-aggregated by dimension key before they are joined to the dimension. This keeps the joins small and
avoids skew, since a high-volume customer, film or store is reduced to a single row.
"""
