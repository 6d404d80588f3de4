-- uses: bronze_json_roundtrip
SELECT * FROM bronze_json_roundtrip
