SELECT * FROM ${uncancelled_transactions} WHERE amount >= 0
