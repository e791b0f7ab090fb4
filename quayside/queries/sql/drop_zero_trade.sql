SELECT * FROM annual_trade WHERE value_kusd > 0 OR net_weight_mt > 0
