SELECT if(chance > 0.075, 'eval', 'train') AS split,
       l_linenumber::BIGINT AS l_linenumber,
       l_quantity::FLOAT AS l_quantity,
       l_extendedprice::FLOAT AS l_extendedprice,
       l_discount::FLOAT AS l_discount,
       l_returnflag,
       o_orderpriority
FROM (SELECT *, ('0x' || substr(md5(l_orderkey::VARCHAR), 1, 13))::BIGINT / pow(2, 52) AS chance
      FROM lineitem JOIN orders ON l_orderkey = o_orderkey)
WHERE chance < 0.1
