WITH {warehouse_tables},
{placements}
SELECT * FROM placements
