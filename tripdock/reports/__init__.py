"""Reports over the stored trips and the zone lookup."""
