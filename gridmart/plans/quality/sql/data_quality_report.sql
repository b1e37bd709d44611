-- uses: staged_sparsity
SELECT * FROM staged_sparsity
