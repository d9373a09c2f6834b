SELECT mapping_id, issues FROM audited
