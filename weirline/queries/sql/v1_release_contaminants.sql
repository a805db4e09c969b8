-- uses: v1_datasets
SELECT * EXCLUDE (selection) FROM v1_datasets WHERE selection = 'contaminants'
