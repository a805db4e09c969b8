-- uses: ordered_datasets
SELECT * EXCLUDE (selection) FROM ordered_datasets WHERE selection = 'contaminants'
