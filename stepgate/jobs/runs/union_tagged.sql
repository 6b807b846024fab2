SELECT *, 'customer' AS foo_column FROM customer WHERE c_acctbal >= 0
UNION ALL BY NAME
SELECT *, 'supplier' AS bar_column FROM supplier WHERE s_acctbal >= 0
