SELECT * FROM rule_failures WHERE model[:3] NOT IN ('stg', 'int')
