SELECT mapping_id, warnings FROM audited
