"""Dashboard measures, computed at caller-specified grains and with caller-specified filters.

``grains`` maps each grain name to its group-by attributes. All grains are returned in one result,
with nulls in the grouping columns that a grain does not use. ``where`` filters by attribute.

Measures follow dashboard conventions and intentionally differ from the KPI reports: ratios are
fractions, division by zero usually returns 0, the discount applies to every unit, and rows with
unmatched foreign keys are kept in a null group instead of being dropped.
"""
