SELECT * FROM rule_failures WHERE model[:3] = 'int'
