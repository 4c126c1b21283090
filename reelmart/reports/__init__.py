"""Business reports, each built as a lazy plan over the star schema.

A report takes a published warehouse, a directory of landed sources, or an open ``StarSchema``.
Facts are aggregated by key before joining to dimensions, so hot customer or film keys do not skew the join.
"""
