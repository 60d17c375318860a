"""DataFrame transformations.

A parameter named ``panel`` takes rows as stored, including duplicates. A parameter named ``days``
expects one row per series and date; use ``rows.deduplicate_days`` to derive it from a panel.
"""
