"""Parameterised DataFrame -> DataFrame transforms.

None writes tables or collects rows; the only actions they start are row counts that prove a
join side small enough to broadcast.
"""
