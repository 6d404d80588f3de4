-- uses: pair_correlations
SELECT * FROM pair_correlations WHERE correlation >= 0.8
