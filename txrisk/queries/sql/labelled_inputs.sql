SELECT * FROM ($raw_inputs) WHERE isMoneyLaundering IN (0, 1)
