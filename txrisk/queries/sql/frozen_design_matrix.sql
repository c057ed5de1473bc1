SELECT row_id, features FROM ($frozen_inputs) WHERE model_name = 'linear_v1'
