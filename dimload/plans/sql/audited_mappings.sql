SELECT * FROM audited
