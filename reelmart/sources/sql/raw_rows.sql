-- The dumps that the rules apply to, unless a statement substitutes others.
SELECT * FROM {stored_rows}
