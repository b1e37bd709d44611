SELECT *
FROM (VALUES ('ALL', 'All Sectors'), ('RES', 'Residential'), ('COM', 'Commercial'), ('IND', 'Industrial'))
    AS members(sector_id, sector_name)
