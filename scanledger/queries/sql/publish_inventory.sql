-- uses: inventory
SELECT * FROM inventory
