-- The table after a refresh that loads the cleaned rows meeting the contract.
{{cleaned_export}}
SELECT * FROM loaded
